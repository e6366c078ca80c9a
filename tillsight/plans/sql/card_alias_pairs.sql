SELECT * FROM card_alias_pairs
