"""Plans that compose operators and compute shared intermediate results only once."""
