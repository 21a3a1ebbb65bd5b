"""Business reports, data checks and sale jobs built from DataFrame plans."""
