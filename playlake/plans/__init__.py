"""Job plans: cleaning (silver), marts (gold), reports, checks and layer loads."""
