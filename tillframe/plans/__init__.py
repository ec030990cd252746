"""Multi-step data flows built from the operators."""
