"""Small-matrix numerical routines that run inside Spark tasks, on one floor's sensors at a time."""
