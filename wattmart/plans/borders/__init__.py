"""Cross-border jobs: the flow map, trade value and graph analysis of the grid."""
