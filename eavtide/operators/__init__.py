"""DataFrame-to-DataFrame operators over entity, attribute and record tables."""
