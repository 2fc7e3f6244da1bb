SELECT label, train_count, test_count, class_weight
FROM label_weights
