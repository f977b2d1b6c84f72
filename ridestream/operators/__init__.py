"""DataFrame -> DataFrame operators over parsed ride events."""
