"""DataFrame-in, DataFrame-out operators over store snapshots, the push feed and the archive."""
