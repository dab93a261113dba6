"""Machine learning on posts: polarity and spam classification, word ratings, author segments and topics."""
