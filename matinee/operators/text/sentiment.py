"""Lexicon-based sentiment scoring, with negation and intensifiers (after Hutto and Gilbert 2014).

Supports English, French, German and Spanish; translate other languages first. Unknown words count as neutral.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from matinee.functions.numbers import is_finite
from matinee.functions.sql import is_one_of, let, quoted
from matinee.functions.words import APOSTROPHE, LETTER
from matinee.operators.text.models import TextModel, with_model_result
from matinee.operators.text.word_tables import Lookup, WordTable, literal_lookup
from matinee.sources.inputs import create_literal_df

# Common English opinion words, grouped by weight.
_OPINION_WORDS = {
    3.0: "amazing brilliant delighted excellent fantastic love loved outstanding perfect superb wonderful",
    2.0: (
        "attractive beautiful best charming comfortable comfy cosy delicious elegant enjoy enjoyed friendly fun "
        "generous glad gladly good great happy helpful immersive impressed kind lovely pleasant pleased polite "
        "recommend recommended satisfied spacious tasty welcoming"
    ),
    1.0: "affordable bright clean clear fair fresh liked nice quick reasonable sharp soft thanks worth",
    -1.0: "bland cold confusing crowded expensive fuzzy gloomy late loud noisy slow sticky weak worn",
    -2.0: (
        "angry annoying bad boring broken burnt careless cramped depressing dirty disappointed disappointing "
        "distorted excessive freezing overpriced poor regret regretted rude rudely sad shame smelly stale "
        "uncomfortable unfortunately unfriendly unhappy unhelpful"
    ),
    -3.0: "appalling awful disgusting dreadful filthy hate hated horrible terrible useless worst",
}
# French, German and Spanish opinion words, with each language starting on a new line. Homographs of English words,
# such as "sale", "fade" and "lent", are excluded.
_FOREIGN_OPINION_WORDS = {
    3.0: (
        "adoré adore excellente fantastique formidable génial magnifique merveilleux parfait parfaite ravi superbe "
        "ausgezeichnet begeistert fantastisch großartig hervorragend liebe liebten perfekt toll wunderbar "
        "adoramos encanta encantados encantó estupendo excelente fantástico magnífico maravilloso perfecta perfecto"
    ),
    2.0: (
        "accueillant agréable aimable aimé apprécié attractif beau belle bon bonne confortable copieux délicieux "
        "élégant généreux heureux immersif poli recommande satisfait serviable spacieux sympathique volontiers "
        "angenehm attraktiv bequem empfehle freundlich gemütlich genossen geräumig gern gut gute guter hilfsbereit "
        "höflich köstlich lecker mitreißend schön üppig zufrieden "
        "abundante acogedor agradable amable atractivo bonito buen buena bueno cómoda cómodo contento cortés delicioso "
        "disfrutamos elegante envolvente espacioso recomiendo sabroso satisfecho servicial"
    ),
    1.0: (
        "abordable clair frais lumineux merci moelleux propre raisonnable rapide "
        "danke frisch günstig klar nett sauber scharf schnell weich "
        "asequible claro fresco gracias justo limpia limpio luminoso nítido rápido suave"
    ),
    -1.0: (
        "bondé bruyant cher chère confus faible flou froid lente sombre usé "
        "abgenutzt düster kalt langsam laut schwach teuer überfüllt unscharf verwirrend "
        "borroso caro confuso débil frío gastado lenta lento oscuro ruidoso soso"
    ),
    -2.0: (
        "agaçant brûlé cassé décevant déçu déformé dommage ennuyeux étroit excessif glacial impoli inconfortable "
        "mauvais mauvaise médiocre négligent rassis regretté "
        "abgestanden ärgerlich bedauerten dürftig eiskalt eng enttäuschend enttäuscht kaputt langweilig nachlässig "
        "schade schlecht schlechte schmutzig unbequem unfreundlich unhöflich verbrannt verzerrt "
        "aburrido decepcionante descuidado distorsionado estrecho excesivo grosero incómodo lamentamos lástima mala "
        "malo molesto quemado rancio roto sucia sucio"
    ),
    -3.0: (
        "affreux dégoûtant détesté épouvantable lamentable nul pire "
        "ekelhaft entsetzlich furchtbar hassten miserabel schrecklich "
        "asqueroso espantoso odiamos peor pésima pésimo"
    ),
}
BUILT_IN_WEIGHTS, _FOREIGN_WEIGHTS = (
    {word: weight for weight, words in by_weight.items() for word in words.split()}
    for by_weight in (_OPINION_WORDS, _FOREIGN_OPINION_WORDS)
)
BUILT_IN_LOOKUP = literal_lookup(BUILT_IN_WEIGHTS, "double")

NEGATIONS = (
    "not",
    "no",
    "never",
    "nothing",
    "nobody",
    "neither",
    "nor",
    "hardly",
    "barely",
    "without",
)
_FOREIGN_NEGATIONS = (
    "pas",
    "jamais",
    "sans",
    "nicht",
    "nie",
    "kein",
    "keine",
    "ohne",
    "nunca",
    "nada",
)
_CONTRAST_WORDS = ("but", "mais", "aber", "pero")
_INTENSIFIERS = "very really so too truly simply extremely absolutely totally très vraiment sehr wirklich muy".split()
_DIMINISHERS = "rather slightly somewhat fairly bit assez plutôt etwas ziemlich algo bastante".split()
_NEGATED = -0.75
_STRENGTHENED = 1.3
_WEAKENED = 0.8
_NORMALIZATION_ALPHA = 15


def build_lexicon(terms: DataFrame) -> WordTable:
    """Build a lexicon from ``term`` and ``weight`` columns, falling back to built-in weights for unlisted words."""
    custom_df = terms.filter(is_finite("weight")).selectExpr(
        "term as key", "double(weight) as value"
    )
    weights = BUILT_IN_WEIGHTS | _FOREIGN_WEIGHTS
    built_in_df = create_literal_df(
        terms.sparkSession, weights.items(), "key string, value double"
    )
    return WordTable(custom_df.union(built_in_df.join(custom_df, "key", "left_anti")))


def tokens(text: str) -> str:
    """Return SQL that tokenizes text, expanding "n't" and keeping the punctuation that ends a negation's scope."""
    expanded = f"regexp_replace(lower({text}), r'n{APOSTROPHE}t(?!{LETTER})', ' not')"
    return f"regexp_extract_all({expanded}, r'{LETTER}++|[.,;:!?]', 0)"


def valence(text: str, weight_of: Lookup) -> str:
    """Return SQL that sums the word weights. A negation in the preceding three words flips and dampens a weight."""
    preceding = "concat_ws(' ', '', get(_tokens, _at - 3), get(_tokens, _at - 2), get(_tokens, _at - 1))"
    negations = "|".join(NEGATIONS + _FOREIGN_NEGATIONS)
    contrasts = "|".join(_CONTRAST_WORDS)
    modifier = rf"""case
        when {preceding} rlike r' ({negations})( (?!(?:{contrasts})\b){LETTER}+)*$' then {_NEGATED}d
        when {is_one_of("get(_tokens, _at - 1)", _INTENSIFIERS)} then {_STRENGTHENED}d
        when {is_one_of("get(_tokens, _at - 1)", _DIMINISHERS)} then {_WEAKENED}d
        else 1d
    end"""
    weights = f"transform(_tokens, _token -> {weight_of('_token')})"
    adjusted_weights = f"transform({weights}, (_weight, _at) -> if(_weight is null, 0d, _weight * {modifier}))"
    return let(
        f"aggregate({adjusted_weights}, 0d, (_sum, _weight) -> _sum + _weight)",
        _tokens=tokens(text),
    )


def normalize_valence(total: str) -> str:
    """Return SQL that normalizes a sum of weights to the range -1 to 1."""
    return let(f"_total / sqrt(_total * _total + {_NORMALIZATION_ALPHA})", _total=total)


def sentiment(text: str, weight_of: Lookup) -> str:
    """Return SQL for the sentiment score of a text."""
    return normalize_valence(valence(text, weight_of))


def with_sentiment(
    df: DataFrame, text: str, using: WordTable | TextModel, output: str = "sentiment"
) -> DataFrame:
    """Add a sentiment score from -1 (negative) to 1 (positive), or null if the text is null.

    ``using`` is a table from ``build_lexicon``, or a model that takes texts and returns scores.
    """
    if isinstance(using, TextModel):
        return with_model_result(df, using, [text], output, "double")
    return using.evaluate(
        df,
        tokens(quoted(text)),
        lambda weight_of: {output: sentiment(quoted(text), weight_of)},
    )
