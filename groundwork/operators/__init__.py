"""DataFrame building blocks: versions, merges, marts, quality rules, reports and graphs."""
