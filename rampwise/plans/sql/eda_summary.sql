SELECT * EXCLUDE (n)
FROM delay_stats
POSITIONAL JOIN tight_turn_share
POSITIONAL JOIN avg_transfer_bag_ratio
POSITIONAL JOIN avg_load_factor
POSITIONAL JOIN delay_regression
