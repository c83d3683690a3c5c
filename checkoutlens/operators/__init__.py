"""DataFrame -> DataFrame operators for cleaning, marts and analyses."""
