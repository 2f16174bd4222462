"""Quality gates and label-free checks on gold rows."""
