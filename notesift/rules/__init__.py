"""Topic rules: JSON representation, validation and compilation to boolean columns."""
