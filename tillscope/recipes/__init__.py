"""The individual transformations used by the reports, each as a standalone query to run, inspect or extend."""
