"""DataFrame operators of the claims warehouse and its reports."""
