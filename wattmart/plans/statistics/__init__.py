"""Statistics of the merit-order effect: how price responds to renewable share."""
