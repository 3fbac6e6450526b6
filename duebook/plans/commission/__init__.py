"""Commission jobs spanning multiple clients or months: agency-wide reporting, history and rate validation."""
