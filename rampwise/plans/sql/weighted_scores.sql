SELECT *, 0.25e0 * neg_slack_minutes_pr + 0.25e0 * transfer_bag_ratio_pr
          + 0.2e0 * special_needs_ratio_pr + 0.2e0 * pax_load_factor_pr AS difficulty_score
FROM daily_percent_rank
