"""Price time series analysis: episodes, spikes and local trading days."""
