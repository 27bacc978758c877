"""Read exports and manually maintained lists, and write results, on any file system that Spark supports."""
