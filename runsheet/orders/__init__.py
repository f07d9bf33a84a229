"""The extract-transform job for order exports."""
