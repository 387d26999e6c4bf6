"""Customer analytics: orders, lifetime value, retention and identity resolution."""
