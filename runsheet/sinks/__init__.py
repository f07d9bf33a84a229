"""Writers that publish output atomically and never overwrite earlier output."""
