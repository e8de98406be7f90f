"""Market reports. Each returns the data for a chart; plotting is left to the caller."""
