"""Load plans: how layers are wired, stored, upserted and refreshed per day."""
