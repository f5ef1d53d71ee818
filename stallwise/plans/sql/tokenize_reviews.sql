SELECT * FROM tokenized
