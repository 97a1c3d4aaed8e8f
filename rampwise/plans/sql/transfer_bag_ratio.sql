SELECT row_id, total_bags, transfer_bags, transfer_bag_ratio
FROM feature_table
