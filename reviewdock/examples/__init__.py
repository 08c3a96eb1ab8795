"""Example user-defined row functions, loaded by name at launch rather than imported by jobs."""
