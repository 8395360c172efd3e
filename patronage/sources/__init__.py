"""Input readers and output writers. All paths are passed as arguments."""
