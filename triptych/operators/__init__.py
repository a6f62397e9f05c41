"""DataFrame transformations that implement the business logic, independent of storage paths."""
