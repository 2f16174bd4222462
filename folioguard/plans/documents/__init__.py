"""Document processing: parse files into text and extract typed fields."""
