SELECT transaction_id, card_id, "timestamp", amount_pln, merchant, src_partition, src_offset
FROM card_txns WHERE contains(card_id, 'CARD-99')
