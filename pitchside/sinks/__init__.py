"""Writers: idempotent upsert, insert-only, scope replacement, legacy cleanup, manifests."""
