-- with tracked = imported
FROM ${attribute_transactions}
