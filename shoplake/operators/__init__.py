"""Layer transforms, analytics and data-quality checks as DataFrame functions."""
