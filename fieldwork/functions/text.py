"""Tokenisation rules and the English stop-word list of the common vectoriser.

Tokens are found with the JVM regex engine: words are maximal runs of
Unicode letters, digits and underscore (``[\\p{L}\\p{N}_]+``), and the
vectoriser keeps only words made of two or more ASCII letters, lower-cased,
so accented or alphanumeric words never yield a token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{N}_]+"
ASCII_TOKEN = r"^[a-zA-Z]{2,}$"
LOWER_LETTER_RUN = r"[a-z]+"

# The 318 English stop words of the scikit-learn CountVectorizer list, in
# alphabetical order (the vectoriser rule removes exactly these tokens).
ENGLISH_STOP_WORDS = """
a about above across after afterwards again against all almost alone along already also although always am
among amongst amoungst amount an and another any anyhow anyone anything anyway anywhere are around as at
back be became because become becomes becoming been before beforehand behind being below beside besides
between beyond bill both bottom but by call can cannot cant co con could couldnt cry de describe detail do
done down due during each eg eight either eleven else elsewhere empty enough etc even ever every everyone
everything everywhere except few fifteen fifty fill find fire first five for former formerly forty found
four from front full further get give go had has hasnt have he hence her here hereafter hereby herein
hereupon hers herself him himself his how however hundred i ie if in inc indeed interest into is it its
itself keep last latter latterly least less ltd made many may me meanwhile might mill mine more moreover
most mostly move much must my myself name namely neither never nevertheless next nine no nobody none noone
nor not nothing now nowhere of off often on once one only onto or other others otherwise our ours
ourselves out over own part per perhaps please put rather re same see seem seemed seeming seems serious
several she should show side since sincere six sixty so some somehow someone something sometime sometimes
somewhere still such system take ten than that the their them themselves then thence there thereafter
thereby therefore therein thereupon these they thick thin third this those though three through throughout
thru thus to together too top toward towards twelve twenty two un under until up upon us very via was we
well were what whatever when whence whenever where whereafter whereas whereby wherein whereupon wherever
whether which while whither who whoever whole whom whose why will with within without would yet you your
yours yourself yourselves
""".split()


def vectorizer_tokens(text: Column | str, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Ordered tokens of the vectoriser rule with stop words removed."""
    t = F.col(text) if isinstance(text, str) else text
    words = F.regexp_extract_all(t, F.lit(WORD), 0)
    kept = F.filter(words, lambda w: w.rlike(ASCII_TOKEN))
    lowered = F.transform(kept, lambda w: F.lower(w))
    if stop_words:
        stops = sorted(set(stop_words))
        # a long literal IN list is planned as a hash-set lookup
        return F.filter(lowered, lambda w: ~w.isin(stops))
    return lowered


def letter_run_tokens(text: Column | str) -> Column:
    """Lower-cased runs of a-z (stop words kept), the word-vector token rule."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(t), F.lit(LOWER_LETTER_RUN), 0)
