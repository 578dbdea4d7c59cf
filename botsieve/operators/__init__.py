"""DataFrame transformations for account analytics."""
