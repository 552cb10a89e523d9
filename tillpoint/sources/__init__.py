"""Raw table schemas, typed reads, the cached columnar copy and the forecast file."""
