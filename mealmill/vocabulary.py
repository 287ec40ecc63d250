"""Domain constants: analysis fields, user settings and their defaults."""

NUTRIENTS = ("calories", "protein", "carbs", "fat")
MACROS = ("protein", "carbs", "fat")

# Attribute columns of the food catalog.
FOOD_VALUES = (*NUTRIENTS, "allergens", "cuisine")

# Atwater factors: kcal per gram.
KCAL_PER_GRAM = {"protein": 4, "carbs": 4, "fat": 9}

# Analysis fields, in the order they are requested from the vision model.
ANALYSIS_FIELDS = (
    "name",
    "short_description",
    "cuisine",
    "ingredients",
    "nutrients",
    "allergens",
    "how_its_made",
    "health_score",
    "dietary_tags",
    "health_benefits",
    "health_concerns",
)
LIST_FIELDS = (
    "ingredients",
    "allergens",
    "dietary_tags",
    "health_benefits",
    "health_concerns",
)

# Default user settings. Weight is in kg and height in cm.
DEFAULT_SETTINGS = {
    "weight": 70.0,
    "height": 170.0,
    "age": 30,
    "gender": "Male",
    "activity": "Moderate",
    "lang": "English",
    "diet": "None",
}

# Daily energy requirement as a multiple of resting energy expenditure.
ACTIVITY_FACTORS = {
    "Sedentary": 1.2,
    "Light": 1.375,
    "Moderate": 1.55,
    "Active": 1.725,
    "Very Active": 1.9,
}

# ISO 639-1 codes of the languages supported for text-to-speech summaries.
SPEECH_CODES = {"English": "en", "Hindi": "hi", "Japanese": "ja", "French": "fr"}

# Allergens excluded by each diet.
DIET_EXCLUSIONS = {
    "Vegan": ["dairy", "egg", "fish", "shellfish"],
    "Vegetarian": ["fish", "shellfish"],
    "Gluten-Free": ["gluten"],
    "Dairy-Free": ["dairy"],
}
