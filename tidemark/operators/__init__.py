"""DataFrame operators over change frames: typing, row kinds, reductions, rolling, heavy hitters."""
