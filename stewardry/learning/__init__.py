"""Models trained on documented catalog entries to help complete the undocumented ones."""
