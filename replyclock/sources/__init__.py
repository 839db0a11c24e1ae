"""Reading and writing: tables by name, XML dumps, text records and SequenceFiles."""
