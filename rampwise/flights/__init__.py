"""Flight scoring pipeline: feed cleaning, rollups, feature engineering and difficulty scoring."""
