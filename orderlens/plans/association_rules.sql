WITH {fact}, {rules}
SELECT antecedent, consequent, support, confidence, lift FROM rules
