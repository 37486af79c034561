"""DataFrame transformations. Stateless operators support both batch and streaming input."""
