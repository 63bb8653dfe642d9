"""The reports. Each takes input frames and returns the result frame, lazily."""
