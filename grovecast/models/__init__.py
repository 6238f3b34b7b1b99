"""Random forests on MLlib: encoding, fitting, validation, tuning and feature selection."""
