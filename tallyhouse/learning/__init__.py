"""Machine learning models for sales. Each trains on data before a cutoff and reports actual outcomes after it."""
