"""Default rules, schemas and policies. Operators accept custom ones as arguments."""
