"""Models trained on the tables, and lightweight offline substitutes for hosted parsers, models and judges."""
