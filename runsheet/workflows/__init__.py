"""Workflow executions that invoke multiple functions as sequential stages."""
