"""Graph analytics on films and persons connected by credits."""
