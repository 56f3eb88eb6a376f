"""Flight jobs composed from the general operators."""
