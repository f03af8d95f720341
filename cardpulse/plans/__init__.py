"""Jobs that chain the operators over tables on disk."""
