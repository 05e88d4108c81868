"""Writers: round-trip-safe CSV folders, text reports and atomically published tables."""
