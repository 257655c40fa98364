"""Readers and writers: the raw incident export, its updates and forecast requests."""
