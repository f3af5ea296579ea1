"""Text corpus preparation for language model training. No other package depends on this one."""
