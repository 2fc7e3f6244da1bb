SELECT feature, category, train_count, category_index
FROM category_codes
