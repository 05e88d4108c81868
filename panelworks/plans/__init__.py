"""Domain plans: silver cleaning, gold roll-up, quality metrics, refresh and incremental jobs."""
