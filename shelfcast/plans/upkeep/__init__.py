"""Jobs that incrementally update stored tables with corrections and new clients."""
