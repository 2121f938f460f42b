"""DataFrame-in, DataFrame-out operators over staged shop tables."""
