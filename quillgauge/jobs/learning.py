"""Training jobs: each saves its model, predicts with the saved copy, and reports metrics on held-out rows."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from quillgauge.functions.lexicon import DEFAULT_LEXICON, AnyLexicon
from quillgauge.jobs.outcome import Outcome, finish_job
from quillgauge.models import categories, stars
from quillgauge.sources.storage import save


def train_lexicon(
    reviews: DataFrame, output: str, lexicon: AnyLexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Learn word weights from star ratings and write them to `<output>/word_weights`."""
    return save(stars.learn_word_weights(reviews, lexicon), f"{output}/word_weights")


def train_review_polarity_model(reviews: DataFrame, output: str) -> Outcome:
    """Train `<output>/model` and write each review's probability of being positive to `<output>/predictions`."""
    examples = stars.polarity_examples(reviews)
    model = _save_and_reload_model(stars.fit_polarity(examples), f"{output}/model")
    predictions = save(stars.predict_polarity(examples, model), f"{output}/predictions")
    return finish_job(
        "learn polarity", predictions, **stars.polarity_quality(predictions)
    )


def train_author_rating_model(
    books: DataFrame, reviews: DataFrame, output: str
) -> Outcome:
    """Train `<output>/model` to predict star ratings from review text, and average its predictions per author."""
    examples = stars.star_examples(reviews)
    model = stars.fit_stars(examples)
    if model is None:
        # With very few ratings, all of them can land in the holdout set. Retrain without a holdout.
        examples = stars.star_examples(reviews, held_out_share=0)
        model = stars.fit_stars(examples)
    title_sums = save(
        stars.title_star_sums(
            examples, _save_and_reload_model(model, f"{output}/model")
        ),
        f"{output}/titles",
    )
    return finish_job(
        "learn stars",
        stars.author_stars(books, title_sums),
        **stars.star_quality(title_sums),
    )


def train_book_category_model(books: DataFrame, output: str) -> Outcome:
    """Train `<output>/model` and write a category for each book with a description to `<output>/predictions`."""
    examples = categories.build_category_examples(books)
    model = save(categories.fit_category_model(examples), f"{output}/model")
    predictions = save(
        categories.predict_categories(examples, model), f"{output}/predictions"
    )
    return finish_job(
        "learn categories",
        predictions,
        **categories.evaluate_category_predictions(predictions),
    )


def _save_and_reload_model(
    model: PipelineModel | None, path: str
) -> PipelineModel | None:
    if model is None:
        return None
    model.write().overwrite().save(path)
    return PipelineModel.load(path)
