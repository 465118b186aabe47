"""DataFrame transformations that turn raw lines into flattened rows and compute aggregates."""
