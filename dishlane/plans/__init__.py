"""Complete pipeline jobs, from input paths to published outputs."""
