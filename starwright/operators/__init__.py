"""Generic DataFrame operators. They are independent of the supply-chain model and write no tables."""
