"""Text completion for prompts and conversations.

A completion model takes model names and prompts and returns responses. For a conversation, the prompt is a
list of turns, each a dict of ``role`` and ``text``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from matinee.operators.distribution import repartition_for_parallelism
from matinee.operators.text.models import TextModel, with_model_result
from matinee.operators.text.stand_in import STUB_MODEL


def completion_models(language_models: DataFrame) -> DataFrame:
    """Filter the model list to models that support completion."""
    return language_models.filter("model_function = 'COMPLETE'")


def choose_model_name(
    language_models: DataFrame, requested: str | None = None
) -> str | None:
    """Validate and return the ``requested`` completion model name, defaulting to the first by name, if any."""
    available = completion_models(language_models)
    if requested is None:
        return available.agg(F.min("model_name")).first()[0]
    if available.filter(col("model_name") == requested).isEmpty():
        raise ValueError(f"{requested!r} is not among the completion models.")
    return requested


def transcript(turns: str) -> str:
    """Build SQL that formats an array of turns as ``role: text`` lines."""
    return f"array_join(transform({turns}, _turn -> _turn.role || ': ' || _turn.text), char(10))"


def route_by_model_name(models: Mapping[str, TextModel]) -> TextModel:
    """Create a completion model that routes each prompt to the model named in its row. Models are loaded lazily."""

    def load():
        loaded = {}

        def dispatch(names: list[str], prompts: list) -> list[str]:
            indices_by_model = defaultdict(list)
            responses = {}
            for index, name in enumerate(names):
                indices_by_model[name].append(index)
            for name, indices in indices_by_model.items():
                if name not in loaded:
                    loaded[name] = models[name].load()
                responses.update(
                    zip(
                        indices,
                        loaded[name](
                            [name] * len(indices), [prompts[i] for i in indices]
                        ),
                        strict=True,
                    )
                )
            return [responses[index] for index in range(len(names))]

        return dispatch

    return TextModel(load, min(model.batch_size for model in models.values()))


def with_completion(
    df: DataFrame,
    model_name: Column | str,
    prompt: str,
    model: TextModel | None = None,
    output: str = "response",
) -> DataFrame:
    """Add each row's response, and ``<output>_error`` for failed calls. Uses the stub model by default."""
    return with_model_result(
        df, model or STUB_MODEL, [model_name, prompt], output, "string"
    )


def complete_conversations(
    turns: DataFrame, model_name: str | None, model: TextModel | None = None
) -> DataFrame:
    """Deduplicate and sort each conversation's turns, skipping incomplete ones, and add the model's next response.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Each conversation is a single prompt, so it must fit
    in one row; duplicate turns are dropped before aggregation.
    """
    valid_turn = "if(turn is not null and role is not null and text is not null, struct(turn, role, text), null)"
    conversations = (
        turns.selectExpr("conv_id", f"{valid_turn} as usable")
        .distinct()
        .groupBy("conv_id")
        .agg(
            expr(
                "transform(sort_array(collect_list(usable)), one -> struct(one.role, one.text)) as turns"
            )
        )
        .withColumn("model_name", lit(model_name).cast("string"))
    )
    with_prompts = repartition_for_parallelism(conversations).withColumn(
        "prompt", expr("if(size(turns) > 0, turns, null)")
    )
    return with_completion(with_prompts, "model_name", "prompt", model).selectExpr(
        "conv_id",
        "bigint(size(turns)) as n_turns",
        "try_element_at(turns, -1).role as last_role",
        f"{transcript('prompt')} as transcript",
        "model_name",
        "response",
        "response_error",
    )
