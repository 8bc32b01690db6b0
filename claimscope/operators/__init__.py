"""DataFrame -> DataFrame operators over the claims, notes and logs."""
